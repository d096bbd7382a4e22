"""Native column expressions. None of them runs Python per row or depends on the session time zone."""
