"""Spark jobs for hourly demand forecasting across many zones.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and
``models`` implement DataFrame transformations, ``streaming`` updates tables as new files arrive, and
``plans`` composes them into runnable jobs.
"""

from curbcast.timeline import FULL_STUDY, TRIAL_STUDY, Span, Study

__all__ = ["FULL_STUDY", "TRIAL_STUDY", "Span", "Study"]
