"""Structured Streaming jobs that update warehouse tables as new files arrive.

Each job processes all available data and returns its table. When rerun with the same ``target``,
it resumes from its checkpoint. With an ``interval``, such as ``"5 minutes"``, it keeps running instead.
No job uses a watermark, so late-arriving rows are never dropped. Deadlines use event time (the feeds'
``changed_at``), so a replay raises the same alerts.
"""
