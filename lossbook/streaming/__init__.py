"""Structured Streaming jobs that incrementally update tables from the application and loan feeds.

The feeds contain duplicates, and corrections can arrive months late or before the original message. Provisions
must reflect every message, so no job sets a watermark. Each job produces the same final table regardless of
message order or batch boundaries, and resumes exactly where it stopped.
"""
