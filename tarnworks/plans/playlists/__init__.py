"""Music recommendations learned from playlists."""
