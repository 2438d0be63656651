"""Streaming jobs that update tables incrementally as files and readings arrive.

Readings can be months late and none may be dropped, so there are no watermarks. Bounded state is kept in Spark's
state store. Unbounded state is kept in the output table itself: each micro-batch appends only its own rows, which
are merged with existing rows on read or during compaction.

Each ``maintain_*`` function takes any stream of raw readings and returns a writer to start with the trigger of
your choice. The ``stream_*`` jobs run these over the stored feed until all available data is processed.
"""
