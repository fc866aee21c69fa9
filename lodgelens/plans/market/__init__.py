"""Prices, bookings and income by city, host and guest."""
