"""SparkSession creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Training loops repeat the same few query plans; cache their code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, setting) to a stack: the original value, then one override per active scope.
_setting_overrides: dict[tuple[SparkSession, str], list[tuple[object, str | None]]] = {}
_settings_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore them on exit. Scopes may overlap across threads."""
    scope_token = object()
    with _settings_lock:
        for key, value in settings.items():
            overrides = _setting_overrides.setdefault(
                (spark, key), [(None, spark.conf.get(key, None))]
            )
            overrides.append((scope_token, value))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in settings:
                remaining = [
                    entry
                    for entry in _setting_overrides.pop((spark, key))
                    if entry[0] is not scope_token
                ]
                if len(remaining) > 1:
                    _setting_overrides[spark, key] = remaining
                if (value := remaining[-1][1]) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
