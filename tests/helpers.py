"""Small hand-made tables for tests, typed by the store's declared schemas."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from reelhouse import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def film(movie_id, title="Film", price="10.00", available=True, stock=100, votes=0, rating=None, year=2000, genre="Drama"):
    return (movie_id, title, "d", year, genre, Decimal(price) if price is not None else None,
            Decimal(rating) if rating is not None else None, stock, votes, available)


def member(user_id, token, balance="0.00", discount=0, is_admin=False, active=True, name=None, nationality="Veloria"):
    return (user_id, name or f"name-{user_id}", "hash", token, nationality, discount,
            Decimal(balance) if balance is not None else None, is_admin, active)


def request(seq, action, token, movie_id=None, order_id=None, body=None, minutes=0):
    b = body if (body is None or isinstance(body, str)) else json.dumps(body)
    return (seq, T0 + dt.timedelta(minutes=minutes + seq), token, action, movie_id, order_id, b)
