"""Business rules that the jobs read instead of hard-coding them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Constants of the business, passed to jobs that need them.

    The defaults describe the current business. The plan functions and
    ``Models`` take a ``Rules``, so another setup runs without code changes.
    """

    # Email fragments that mark internal test accounts.
    test_email_fragments: tuple[str, ...] = ("+test", "qa.team")
    # Product-name phrase of the assessment report sold in the shop.
    report_phrase: str = "Type Insight Report"
    # Title of the playlist whose members are guided exercises.
    parent_playlist: str = "Guided Exercises"
    # Videos kept in the video dimension but excluded from playlist rules.
    excluded_videos: tuple[str, ...] = ("JN6_DzrYWTB",)
    # Exercise categories that the decay curve follows.
    decay_categories: tuple[str, ...] = (
        "Core Method",
        "Inner Dialogue",
        "Dream Work",
        "Symbol Study",
        "Emotion Practice",
        "Mythic Figures",
    )
    # Podcast show ids and the tag each one carries.
    podcast_shows: tuple[tuple[str, str], ...] = (
        ("4kQm9ZpXw2LrT7vBn3sHcY", "evening_depths"),
        ("7aJd2NqVf8GtK1xPzR5wEo", "inner_workroom"),
    )
    # Reporting date used for "complete quarter" and refresh windows.
    as_of: dt.date = dt.date(2025, 12, 31)
    # First date of video history for full reloads.
    history_start: dt.date = dt.date(2013, 1, 1)
    # Minimum number of videos for a decay-curve quarter to be reported.
    decay_min_videos: int = 10
    # Number of quarters since publication that the lifecycle tracks.
    lifecycle_quarters: int = 20
    # Platforms the revenue ledger accepts.
    ledger_platforms: tuple[str, ...] = ("woocommerce", "learnworlds", "youtube")
    # Shop payment methods whose orders do not pass through card charges.
    direct_gateways: tuple[str, ...] = ("ppcp-gateway", "woocommerce_payments")


DEFAULT_RULES = Rules()
