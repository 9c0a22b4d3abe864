"""Structured Streaming jobs that consume the topics.

Each job processes all available messages and stops, so it can be scheduled like a batch job, and
resumes from its checkpoint on the next run. Reports can arrive weeks late and must still be
counted, so no job uses a watermark.
"""
