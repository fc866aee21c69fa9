"""Machine learning models trained on listings and bookings."""
