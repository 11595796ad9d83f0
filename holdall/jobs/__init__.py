"""Batch jobs that write data: publishing, exports, alerting and log maintenance."""
