"""Reports on valid trips. They aggregate by id first, then join names onto the small result."""
