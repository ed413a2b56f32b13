"""Geographic expressions: great-circle distance and geohash cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0088
KM_PER_MILE = 1.609344
# The geohash alphabet: base 32 without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def geohash_values(lat: np.ndarray, lon: np.ndarray, chars: int) -> list[str]:
    """Geohash by interval bisection, longitude first; a value at the midpoint goes up."""
    n = len(lat)
    lat_lo, lat_hi = np.full(n, -90.0), np.full(n, 90.0)
    lon_lo, lon_hi = np.full(n, -180.0), np.full(n, 180.0)
    codes = np.zeros((n, chars), dtype=np.int64)
    for bit in range(chars * 5):
        if bit % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            up = lon >= mid
            lon_lo, lon_hi = np.where(up, mid, lon_lo), np.where(up, lon_hi, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            up = lat >= mid
            lat_lo, lat_hi = np.where(up, mid, lat_lo), np.where(up, lat_hi, mid)
        codes[:, bit // 5] = codes[:, bit // 5] * 2 + up
    return ["".join(GEOHASH_ALPHABET[c] for c in row) for row in codes]


def geohash(lat: Column, lon: Column, chars: int = 5) -> Column:
    """Geohash cell of a point as a ``chars``-character string (vectorised pandas function)."""
    @F.pandas_udf(T.StringType())
    def cell(la: pd.Series, lo: pd.Series) -> pd.Series:
        return pd.Series(geohash_values(la.to_numpy(float), lo.to_numpy(float), chars))
    return cell(lat, lon)
