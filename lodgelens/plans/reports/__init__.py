"""End-to-end report pipelines, from raw input to written output."""
