"""Reports on guests' home locations. The feeds do not include coordinates for places."""
