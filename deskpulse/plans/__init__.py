"""plans of deskpulse."""
