"""The two published JSON snapshots."""
