"""Product usage and technical friction."""
