"""Runnable jobs, report compositions, run parameters and reference SQL."""
