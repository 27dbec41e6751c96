"""Load plans: the multi-step jobs that write and maintain a stored warehouse."""
