"""Live jobs built on Structured Streaming.

After an outage, scans can arrive hours or days late and must still be processed. Jobs therefore use no watermarks,
and their results do not depend on arrival order or micro-batch boundaries.
"""
