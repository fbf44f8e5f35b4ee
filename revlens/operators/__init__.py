"""DataFrame operators: cleaning steps, summaries, search, result tables,
profiles and moderation."""
