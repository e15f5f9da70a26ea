"""Pure Python reference model that processes requests sequentially. Batch and streaming jobs must match it."""

from __future__ import annotations

from collections import Counter, namedtuple
from datetime import timedelta
from itertools import pairwise

from showbill.model import SCHEMAS, STORED_TABLES

ROW_TYPES = {
    table: namedtuple(table, schema.names) for table, schema in SCHEMAS.items()
}
REQUEST_TABLES = {
    "organise": "gig_request",
    "book": "booking_request",
    "cancel": "cancel_request",
}


def sort_performances(performances):
    return sorted(performances, key=lambda p: (p.ontime, p.duration, p.actid))


def find_first_violation(gigdate, performances) -> str | None:
    last_end = gigdate
    for performance in sort_performances(performances):
        if performance.ontime < last_end:
            return "TIME CONFLICT"
        if performance.ontime - last_end > timedelta(minutes=20):
            return "TIME INTERVAL TOO LARGE"
        if performance.duration > 120:
            return "ACT OVERTIME"
        last_end = performance.ontime + timedelta(minutes=performance.duration)
        if last_end.date() != performance.ontime.date():
            return "DATE CROSSED"
    return None


class ReferenceModel:
    def __init__(self, tables):
        self.rows = {
            table: [ROW_TYPES[table](*row) for row in tables.get(table, [])]
            for table in SCHEMAS
        }
        self.emailed = {}

    def stored(self) -> dict[str, Counter]:
        return {table: Counter(map(tuple, self.rows[table])) for table in STORED_TABLES}

    def apply(self, *kinds: str) -> list[tuple]:
        """Apply requests of the given kinds and return `(kind, seq, outcome, gigid, ticketid, final_cost)` for each."""
        results = list(self._answer(*kinds))
        costs = {ticket.ticketid: ticket.cost for ticket in self.rows["ticket"]}
        return [(*result, costs.get(result[-1])) for result in results]

    def _answer(self, *kinds: str):
        requests = {
            (row.seq, rank): (kind, row)
            for rank, kind in enumerate(kinds)
            for row in self.rows[REQUEST_TABLES[kind]]
        }
        for _, (kind, request) in sorted(requests.items()):
            yield kind, request.seq, *getattr(self, kind)(request)

    def state(self, gig) -> tuple:
        """Return a gig's current `(gigstatus, performances, sold, income, reason)`."""
        lineup = sort_performances(self.find("act_gig", gigid=gig.gigid))
        tickets = self.find("ticket", gigid=gig.gigid)
        overload = "VENUE OVERLOAD" if lineup and self._seats_left(gig) < 0 else None
        reason = (
            find_first_violation(gig.gigdate, lineup[:1])
            or overload
            or find_first_violation(gig.gigdate, lineup)
        )
        return (
            gig.gigstatus,
            len(lineup),
            len(tickets),
            sum(ticket.cost for ticket in tickets),
            reason,
        )

    def history(self) -> list[tuple]:
        """Apply all requests and return `(gigid, version, from_seq, to_seq, *state)` for every version of each gig."""
        states = {gig.gigid: [(None, self.state(gig))] for gig in self.rows["gig"]}
        for _, seq, _, gigid, _ in self._answer(*REQUEST_TABLES):
            for gig in self.find("gig", gigid=gigid):
                gig_history = states.setdefault(gigid, [])
                if not gig_history or gig_history[-1][1] != self.state(gig):
                    gig_history.append((seq, self.state(gig)))
        return [
            (gigid, version, from_seq, to_seq, *state)
            for gigid, versions in states.items()
            for version, ((from_seq, state), (to_seq, _)) in enumerate(
                pairwise([*versions, (None, None)]), 1
            )
        ]

    def find(self, table, **filters):
        return [
            row
            for row in self.rows[table]
            if all(getattr(row, name) == value for name, value in filters.items())
        ]

    def _add(self, table, *values):
        self.rows[table].append(ROW_TYPES[table](*values))

    def _update(self, table, gigid, **values):
        self.rows[table] = [
            row._replace(**values) if row.gigid == gigid else row
            for row in self.rows[table]
        ]

    def _next_id(self, table):
        return max((row[0] for row in self.rows[table]), default=0) + 1

    def _seats_left(self, gig):
        venues = self.find("venue", venueid=gig.venueid)
        return (
            venues[0].capacity - len(self.find("ticket", gigid=gig.gigid))
            if venues
            else float("inf")
        )

    def organise(self, request):
        venues = self.find("venue", venuename=request.venuename)
        if not venues:
            return "VENUE NOT FOUND", None, None
        if not self._is_valid(request):
            return "INVALID REQUEST", None, None
        gigid = self._next_id("gig")
        gigdate = request.lineup[0][2]
        performances = [
            ROW_TYPES["act_gig"](actid, gigid, *rest) for actid, *rest in request.lineup
        ]
        if violation := find_first_violation(gigdate, performances):
            return violation, None, None
        self._add(
            "gig", gigid, min(venues).venueid, request.gigtitle, gigdate, "GoingAhead"
        )
        self._add("gig_ticket", gigid, "A", request.adult_price)
        self.rows["act_gig"] += performances
        return "CREATED", gigid, None

    def _is_valid(self, request):
        if None in (request.gigtitle, request.adult_price) or not request.lineup:
            return False
        if any(entry is None or None in entry for entry in request.lineup):
            return False
        lineup_valid = all(
            self.find("act", actid=actid) and min(fee, minutes) >= 0
            for actid, fee, _, minutes in request.lineup
        )
        return (
            lineup_valid and len(request.gigtitle) <= 100 and request.adult_price >= 0
        )

    def book(self, request):
        gigs = self.find("gig", gigid=request.gigid)
        prices = self.find(
            "gig_ticket", gigid=request.gigid, pricetype=request.pricetype
        )
        customer = (request.customername, request.customeremail)
        if not gigs:
            return "GIG NOT FOUND", request.gigid, None
        if not prices:
            return "PRICETYPE NOT FOUND", request.gigid, None
        if any(field is None or len(field) > 100 for field in customer):
            return "INVALID REQUEST", request.gigid, None
        if self._seats_left(gigs[0]) <= 0:
            return "NO AVAILABLE SEAT", request.gigid, None
        ticketid = self._next_id("ticket")
        self._add(
            "ticket",
            ticketid,
            request.gigid,
            request.pricetype,
            min(prices).cost,
            *customer,
        )
        return "BOOKED", request.gigid, ticketid

    def cancel(self, request):
        outcome = self._withdraw(request)
        if outcome.startswith("CANCEL"):
            for ticket in self.find("ticket", gigid=request.gigid):
                notification = (
                    request.gigid,
                    ticket.ticketid,
                    ticket.customeremail,
                    ticket.cost,
                )
                self.emailed.setdefault(ticket.ticketid, notification)
            self._update("gig", request.gigid, gigstatus="Cancelled")
            self._update("ticket", request.gigid, cost=0)
        return outcome, request.gigid, None

    def _withdraw(self, request):
        matching_actids = [
            act.actid for act in self.find("act", actname=request.actname)
        ]
        lineup = sort_performances(self.find("act_gig", gigid=request.gigid))
        if not matching_actids:
            return "ACT NOT FOUND"
        if not lineup:
            return "GIG NOT FOUND"
        rows_to_delete = self.find(
            "act_gig", gigid=request.gigid, actid=min(matching_actids)
        )
        if not rows_to_delete:
            return "ACT NOT EXIST IN THIS GIG"
        self.rows["act_gig"] = [
            row for row in self.rows["act_gig"] if row not in rows_to_delete
        ]
        if lineup[-1].actid in matching_actids:
            return "CANCEL GIG DUE TO HEADLINE ACT"
        [gig] = self.find("gig", gigid=request.gigid)
        if (
            find_first_violation(gig.gigdate, self.find("act_gig", gigid=request.gigid))
            or self._seats_left(gig) < 0
        ):
            return "CANCEL GIG DUE TO INTERVAL / TIME CONFLICT"
        return "REMOVED"
