"""Reviews of suggested edits to a manuscript: queues, decisions and redlines."""
