"""Statistical models fitted across all companies."""
