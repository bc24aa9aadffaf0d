"""Blocked Gibbs sampling step for the Pitman-Yor Chinese restaurant process."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from curbcast.llm.batches import find_run_starts

# Table counts are sampled from the exact distribution for up to this many customers.
MAX_EXACT_CUSTOMERS = 64


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resample the number of tables for each (restaurant, dish) pair, given its customer count.

    ``new_table_weight`` is the weight of opening a table for the dish: the restaurant's new-table weight times
    the dish's probability in the parent. A customer joins an existing table with weight ``size - discount``. Summing
    over all seatings of ``c`` customers at ``t`` tables gives ``new_table_weight ** t`` times a generalised
    Stirling number (Teh, 2006). Predictions depend only on ``t``, so table assignments are not stored.
    """
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint8), kind="stable")
    ]
    log_stirling = _log_stirling(discount)
    for start, stop in pairwise(
        [*find_run_starts(customers[exact_idx]), len(exact_idx)]
    ):
        group_idx = exact_idx[start:stop]
        size = customers[exact_idx[start]]
        log_weights = log_stirling[size, 1 : size + 1, None] + np.outer(
            np.arange(size), np.log(new_table_weight[group_idx])
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[group_idx] += (
            cum_weights < cum_weights[-1] * rng.random(len(group_idx))
        ).sum(axis=0)
    is_large = customers > MAX_EXACT_CUSTOMERS
    tables[is_large] = _approximate_table_counts(
        customers[is_large], new_table_weight[is_large], discount, rng
    )
    return tables


def sample_new_table_weight(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's new-table weight from a gamma distribution with mean ``strength + discount * tables``.

    A restaurant's dishes are conditionally independent given this auxiliary variable, so they can be resampled in parallel.
    """
    return discount * rng.gamma(strength / discount + tables)


def _log_stirling(discount: float) -> np.ndarray:
    log_values = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 2), -np.inf)
    log_values[1, 1] = 0
    for n_customers in range(1, MAX_EXACT_CUSTOMERS):
        tables = np.arange(1, n_customers + 1)
        log_values[n_customers + 1, tables] = log_values[n_customers, tables] + np.log(
            n_customers - discount * tables
        )
        log_values[n_customers + 1, tables + 1] = np.logaddexp(
            log_values[n_customers + 1, tables + 1], log_values[n_customers, tables]
        )
    return log_values


def _approximate_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a binomial matched to the saddle-point mean and variance, for any customer count."""
    n_remaining = customers - 1
    low = np.full(len(n_remaining), -40.0)
    high = np.full(len(n_remaining), 600.0)
    for _ in range(40):
        log_odds = (low + high) / 2
        log_tilt = -np.logaddexp(0, -log_odds)
        log_complement = -np.logaddexp(0, log_odds)
        below_target = np.log(new_table_weight) + log_tilt + (
            discount - 1
        ) * log_complement < np.log(n_remaining)
        low = np.where(below_target, log_odds, low)
        high = np.where(below_target, high, log_odds)
    mean = -new_table_weight / discount * np.expm1(discount * log_complement)
    trials = np.clip(
        np.ceil(mean**2 * (1 + (1 - discount) * np.exp(log_odds)) / n_remaining),
        1,
        n_remaining,
    )
    return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
