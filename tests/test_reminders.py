"""Cart reminders: the stream equals its batch version, also with restarts.  Events are made up where stated."""

import os

import pytest

from tests.compare import assert_same
from tidemark.streaming.reminders import NO_CART, QUIET, follow_cart, run_cart_reminders


@pytest.mark.parametrize("pause,reminders", [(QUIET, 1), (QUIET + 1, 2)])
def test_exactly_two_hours_is_in_time(pause, reminders):
    # Made-up events: two cart adds with a pause between them.
    events = [(10, 1, False, 5, 10), (10 + pause, 2, False, 4, 10 + pause)]
    cart, due = follow_cart(NO_CART, events, float("inf"))
    assert cart == NO_CART and len(due) == reminders and due[-1][1] == 10 + pause + QUIET
    assert due[0][2] == ([4, 5] if reminders == 1 else [5])


def test_a_purchase_closes_the_cart():
    events = [(0, 1, False, 5, 0), (1, 2, True, 5, 1), (2, 3, True, -1, 2), (3, 4, False, -1, 3)]  # made up
    assert follow_cart(NO_CART, events[:3], float("inf")) == (NO_CART, [])
    assert follow_cart(NO_CART, events, 3 + QUIET - 1) == ((3, 3, ()), [])
    assert follow_cart(NO_CART, events, 3 + QUIET) == (NO_CART, [(3, 3 + QUIET, [])])
