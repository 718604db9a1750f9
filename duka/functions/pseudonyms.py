"""Pseudonyms that only the holder of a secret can trace back or make."""

from __future__ import annotations

import base64
import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LENGTH = 20  # characters of six bits each


def pseudonyms(secret: str, kind: str) -> Callable[[Column], Column]:
    """A function that replaces each text by a keyed hash of 20 characters; NULL stays NULL.

    Equal texts get equal pseudonyms, under one secret and ``kind``.  The secret travels
    inside the function and not as a literal, which plans and event logs would show.
    """
    key = hmac.digest(secret.encode(), kind.encode(), hashlib.sha256)

    def one(text: str | None) -> str | None:
        if text is None:
            return None
        return base64.urlsafe_b64encode(hmac.digest(key, text.encode(), hashlib.sha256))[:LENGTH].decode()

    @F.pandas_udf("string")
    def pseudonym(texts: pd.Series) -> pd.Series:
        return texts.map(one, na_action="ignore").astype(object)

    return pseudonym
