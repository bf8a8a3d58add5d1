"""Trip analytics, implemented as DataFrame transformations."""
