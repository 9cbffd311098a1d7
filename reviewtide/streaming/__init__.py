"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the files that have landed since its last run and then stops. None uses a
watermark, because reviews can arrive arbitrarily late. Writes are idempotent, so replaying a
micro-batch has no effect.
"""
