"""Restaurant offers: match short-lived campaigns with subscribers and trigger push messages."""
