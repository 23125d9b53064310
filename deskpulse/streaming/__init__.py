"""streaming of deskpulse."""
