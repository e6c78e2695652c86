"""Named jobs, their configuration, and the pipelines built from them."""
