"""State transition functions that process new rows for a single loan or client.

Each function updates ``state`` in place and yields output rows. State never grows with the number of messages per
month and never holds more than one slice of a client's loans. Timestamps are microseconds since the Unix epoch.
"""

from collections import Counter
from collections.abc import Iterator


def vintage_changes(state: dict, reports: list[dict]) -> Iterator[dict]:
    """Store a loan's latest report per month and yield signed deltas for the affected vintage cells."""

    def get_vintage_cells() -> set[tuple]:
        cohort = min(map(int, state), default=0)
        return {
            (cohort, int(month) - cohort, defaulted)
            for month, (_, _, defaulted) in state.items()
        }

    previous = get_vintage_cells()
    _upsert_latest_reports(state, reports, "defaulted")
    for cohort, mob, defaulted in previous ^ get_vintage_cells():
        sign = -1 if (cohort, mob, defaulted) in previous else 1
        yield {
            "cohort": cohort,
            "mob": mob,
            "total_loans": sign,
            "default_count": sign * defaulted,
        }


def standing_changes(state: dict, reports: list[dict]) -> Iterator[dict]:
    """Store the latest reports for a loan's two most recent months and yield count deltas when its status changes."""

    def get_status() -> dict:
        (_, _, client, dpd), *earlier = (
            state[month] for month in sorted(state, key=int, reverse=True)
        )
        return {
            "client": client,
            "days": dpd,
            "days_before": earlier[0][-1] if earlier else 0,
        }

    previous = get_status() if state else None
    _upsert_latest_reports(state, reports, "client", "days")
    for month in sorted(state, key=int)[:-2]:
        del state[month]
    if get_status() != previous:
        yield get_status() | {"loans": 1}
        if previous:
            yield previous | {"loans": -1}


def client_figures(state: dict, changes: list[dict]) -> Iterator[dict]:
    """Count a client's loans by stage and days past due, and yield the maximum of each with the total loan count.

    Both maximums are null if the client has no loans.
    """
    loan_counts = Counter(
        {(stage, dpd): count for stage, dpd, count in state.get("held", ())}
    )
    for change in changes:
        loan_counts[change["stage"], change["days"]] += change["loans"]
    state["held"] = [[*status, count] for status, count in loan_counts.items() if count]
    yield {
        "current_stage": max((stage for stage, _ in +loan_counts), default=None),
        "max_dpd": max(
            (dpd for _, dpd in +loan_counts if dpd is not None), default=None
        ),
        "num_loans": loan_counts.total(),
    }


def provision_moves(state: dict, events: list[dict]) -> Iterator[dict]:
    """Store a client's exposure and loan counts, and yield signed rows that transfer the exposure between stages."""
    previous = state.get("booked")
    (metrics,) = client_figures(
        state, [event for event in events if not event["exposure"]]
    )
    if exposure := next(
        (event["exposure"] for event in events if event["exposure"]), previous
    ):
        state["booked"] = exposure | {"stage": metrics["current_stage"]}
        if state["booked"] != previous:
            yield state["booked"] | {"sign": 1}
            if previous:
                yield previous | {"sign": -1}


def default_alert(state: dict, reports: list[dict]) -> Iterator[dict]:
    """Store a loan's earliest default report and yield it whenever it changes, is withdrawn or is restored.

    Non-defaulted months are stored too, because a correction can arrive before the default it withdraws.
    """
    months = state.setdefault("months", {})
    previous = state.get("alert")
    _upsert_latest_reports(months, reports, "defaulted")
    if default_reports := [
        report for report in (previous, *reports) if report and report["defaulted"]
    ]:
        earliest = min(default_reports, key=_version)
        state["alert"] = earliest | {
            "withdrawn": not months[str(earliest["month"])][-1]
        }
        if state["alert"] != previous:
            yield state["alert"]


def application_notices(state: dict, events: list[dict]) -> Iterator[dict]:
    """Store a client's earliest application and fan it out to each loan slice that has not received it yet."""
    previous = state.get("application")
    notified = set(state.get("slices", ()))
    slices = notified | {
        event["slice"] for event in events if event["slice"] is not None
    }
    state["slices"] = sorted(slices)
    if applications := [
        event for event in (previous, *events) if event and event["slice"] is None
    ]:
        earliest = state["application"] = min(applications, key=_version)
        yield from (
            earliest | {"slice": index}
            for index in (slices - notified if earliest == previous else slices)
        )


def early_hits(state: dict, events: list[dict]) -> Iterator[dict]:
    """Aggregate the arrears reports sent between the application and its ``deadline`` for a slice of a client's loans.

    The earliest application can only move to an earlier time, so reports after its deadline are evicted from state.
    """
    reports = {
        (event["loan"], event["sent"], event["days"])
        for event in events
        if event["loan"] is not None
    }
    state["reports"] = sorted(reports.union(map(tuple, state.get("reports", ()))))
    if applications := [
        event
        for event in (state.get("application"), *events)
        if event and event["loan"] is None
    ]:
        earliest = state["application"] = min(applications, key=_version)
        state["reports"] = [
            report for report in state["reports"] if report[1] <= earliest["deadline"]
        ]
        reports_in_window = [
            report for report in state["reports"] if report[1] >= earliest["sent"]
        ]
        yield {
            "applied": earliest["sent"],
            "pd": earliest["pd"],
            "first_hit": min((sent for _, sent, _ in reports_in_window), default=None),
            "hit_loans": len({loan for loan, _, _ in reports_in_window}),
            "max_dpd": max((dpd for _, _, dpd in reports_in_window), default=None),
        }


def _version(message: dict) -> list[int]:
    return [message["sent"], message["message_id"]]


def _upsert_latest_reports(months: dict, reports: list[dict], *fields: str) -> None:
    for report in reports:
        month = str(report["month"])
        if _version(report) > months.get(month, [])[:2]:
            months[month] = [*_version(report), *[report[field] for field in fields]]
