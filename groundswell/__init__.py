"""Groundswell detects trends in social media posts, in both batch and streaming modes."""

from groundswell.settings import Lateness, Period, TrendRules, Windows

__all__ = ["Lateness", "Period", "TrendRules", "Windows"]
