"""Staging and mart jobs, checks, exports and loads, as DataFrame functions."""
