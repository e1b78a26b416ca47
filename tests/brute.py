"""Brute-force NumPy versions of the monitoring metrics, for checking the Spark plans."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from lendwatch import schema as S


def good(df: pd.DataFrame, has_ts: bool = True) -> pd.DataFrame:
    p = df["prob_default"]
    ok = df["applicant_id"].notna() & p.notna() & ~np.isnan(p.astype(float)) & (p >= 0) & (p <= 1)
    ok &= df["predicted_default"].isin([0, 1])
    ok &= df["actual_default"].isna() | df["actual_default"].isin([0, 1])
    if has_ts:
        ok &= df["scored_at"].notna()
    return df[ok]


def auc_pairs(scores: np.ndarray, labels: np.ndarray):
    pos = np.sort(scores[labels == 1])
    neg = np.sort(scores[labels == 0])
    if len(pos) == 0 or len(neg) == 0:
        return None
    below = np.searchsorted(neg, pos, side="left")
    equal = np.searchsorted(neg, pos, side="right") - below
    return float((below + 0.5 * equal).sum() / (len(pos) * len(neg)))


def ks(scores: np.ndarray, labels: np.ndarray):
    pos = np.sort(scores[labels == 1])
    neg = np.sort(scores[labels == 0])
    if len(pos) == 0 or len(neg) == 0:
        return None
    t = np.unique(scores)
    tpr = 1 - np.searchsorted(pos, t, side="left") / len(pos)
    fpr = 1 - np.searchsorted(neg, t, side="left") / len(neg)
    return float(max(0.0, (tpr - fpr).max()))


def deciles(values: np.ndarray) -> np.ndarray:
    v = np.sort(values)
    n = len(v)
    idx = [math.ceil(k * n / 10) - 1 for k in range(1, 10)]
    return np.unique(v[idx])


def shares(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    bins = np.searchsorted(edges, values, side="left")
    return np.bincount(bins, minlength=len(edges) + 1) / len(values)


def psi(a: np.ndarray, b: np.ndarray) -> float:
    a = np.maximum(a, 1e-4)
    b = np.maximum(b, 1e-4)
    return float(((a - b) * np.log(a / b)).sum())


def js(a: np.ndarray, b: np.ndarray) -> float:
    m = (a + b) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        ta = np.where(a > 0, a * np.log2(a / m), 0.0)
        tb = np.where(b > 0, b * np.log2(b / m), 0.0)
    return float(math.sqrt(max(0.0, 0.5 * ta.sum() + 0.5 * tb.sum())))


def wasserstein(w: np.ndarray, b: np.ndarray) -> float:
    u = np.unique(np.concatenate([w, b]))
    ws, bs = np.sort(w), np.sort(b)
    fw = np.searchsorted(ws, u, side="right") / len(w)
    fb = np.searchsorted(bs, u, side="right") / len(b)
    return float((np.abs(fw - fb)[:-1] * np.diff(u)).sum())


def used_values(df: pd.DataFrame, col: str) -> np.ndarray:
    v = df[col].astype(float).to_numpy()
    return v[~np.isnan(v)]


MONITORED = S.MONITORED_COLUMNS
