"""operators of deskpulse."""
