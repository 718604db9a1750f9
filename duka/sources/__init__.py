"""Where data comes from and goes to: the landing zone and the warehouse table."""
