"""Streaming reports and analytics for retail order files, built on Apache Spark."""

from tillstream.layouts import LAYOUTS, V1, V2, Layout, layout_for

__all__ = ["LAYOUTS", "V1", "V2", "Layout", "layout_for"]
