"""Admin requests of one log meet names and ids as they stand at their turn."""

from __future__ import annotations

from decimal import Decimal
from reelhouse.plans import replay
from tests.helpers import film, frame, member, request

NAMESPACE = "9d3c51e2-4a7f-4c88-b1e6-0f2a7c5d8e13"


def _register(seq, name):
    return request(seq, "register", "tok-admin", body={"name": name, "password": "made up", "nationality": "Veloria"})


def test_checkouts_pay_for_the_carts_as_they_stand(spark):
    log = [
        request(1, "cart_add", "t", movie_id=1, body={"quantity": 2}),
        request(2, "cart_remove", "t", movie_id=2),
        request(3, "checkout", "t"),
        request(4, "cart_remove", "t", movie_id=1),
        request(5, "checkout", "t"),
        request(6, "cart_add", "t", movie_id=3),
        request(7, "checkout", "t"),
        request(8, "cart_add", "nobody", movie_id=1),
        request(9, "cart_add", "t", movie_id=1, body={"quantity": "x"}),
        request(10, "cart_remove", "nobody", movie_id=1, body="x"),
        request(11, "checkout", None),
        request(12, "cart_add", "s", movie_id=1),
        request(13, "checkout", "s"),
    ]
    members = frame(spark, "members", [member("u", "t", balance="100.00", discount=50), member("v", "s", balance="1.00")])
    films = frame(spark, "films", [film(1, price="40.00"), film(2, price="80.00"), film(3, available=False)])
    # The older cart holds film 2, which the newer one doesn't; film 9 no longer exists.
    baskets = frame(spark, "baskets", [(1, "u", None), (5, "u", None)])
    lines = frame(spark, "basket_lines", [(1, 2, 1), (5, 1, 1), (5, 9, 3)])
    got = replay.replay_cart_log_with_checkouts(frame(spark, "request_log", log), members, films, baskets, lines, frame(spark, "purchases", []))
    rows = {r.seq: (r.status, r.held, r.order_id, r.total and int(r.total), r.balance_after and int(r.balance_after)) for r in got.collect()}
    assert rows[1] == ("OK", 3, None, None, 100)
    assert rows[2] == ("MOVIE_NOT_FOUND", 0, None, None, 100)
    assert rows[3] == ("OK", None, 5, 100, Decimal(0))  # half of 3 x 40 and 80
    assert rows[4][:2] == ("MOVIE_NOT_FOUND", 0)
    assert rows[5][0] == "OK" and rows[5][2] > 5 and not rows[5][3]
    assert rows[6][:2] == ("NOT_FOUND", 0) and rows[7][0] == "OK" and rows[7][2] != rows[5][2]
    assert [rows[k][0] for k in range(8, 14)] == ["USER_NOT_FOUND", "BAD_REQUEST", "BAD_REQUEST", "USER_NOT_FOUND", "NOT_FOUND", "CREATE_ORDER_FAILED"]
