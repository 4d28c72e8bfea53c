"""Reports that compare guest preferences with what places offer."""
