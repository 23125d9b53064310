"""functions of deskpulse."""
