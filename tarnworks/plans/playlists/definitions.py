"""DuckDB SQL reference query for the expected output of playlist preprocessing."""

PLAYLIST_SEQUENCES = """
    SELECT playlist_id, list(track_id ORDER BY pos) AS tracks, count(*) AS track_count
    FROM (SELECT DISTINCT * FROM playlist_tracks WHERE track_id IS NOT NULL)
    GROUP BY playlist_id
"""
