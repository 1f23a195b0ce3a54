"""The three detectors on live feeds (Structured Streaming).

Uploaded files arrive in a landing folder; each is one micro-batch.  A report
is *late* for a stateful detector when its time is below the largest time of
the reports that detector kept from strictly earlier files; late reports are
dropped (and can be listed with :func:`roadwatch.streaming.jobs.late_reports`).
The stateless speed radar drops nothing.
"""
