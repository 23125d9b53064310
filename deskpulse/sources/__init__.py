"""sources of deskpulse."""
