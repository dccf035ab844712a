"""Policy announcements and the shock measures derived from them."""
