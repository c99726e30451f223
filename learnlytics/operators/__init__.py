"""Reusable distributed operators the jobs are composed of."""
