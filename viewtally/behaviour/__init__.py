"""Device behaviour over time: sessions, channel switches and retention."""
