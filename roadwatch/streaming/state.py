"""State functions for ``applyInPandasWithState``.

Vehicles share a fixed number of states, each by the hash of its key.  A call of a
state function costs far more than the few reports of one vehicle, so there is one
call per group of vehicles, whose number does not grow with the traffic.

Reports reach these functions with the marks of their upload (see
:mod:`roadwatch.streaming.arrivals`), so lateness never depends on which uploads
share a micro-batch.  The watermark only tells when state can be let go.

Event time inside the streams is ``time`` seconds plus :data:`OFFSET_S`, so that
every int time maps to a positive timestamp: the first watermark is the epoch.
With a 1 ms watermark delay, the watermark ``W`` of a micro-batch is ``(M +
OFFSET_S) * 1000 - 1`` where ``M`` is the largest time of earlier micro-batches.
"""

import json
from collections import Counter

import numpy as np
import pandas as pd

OFFSET_S = 2**31 + 1
# Event time of the end-of-input marker: beyond every int time plus offset.
END_S = 2**33


def _deadline_ms(time_s):
    # The watermark passes this once M > time_s.
    return (time_s + OFFSET_S) * 1000


def _frames(pdfs) -> pd.DataFrame:
    frames = [pdf for pdf in pdfs if len(pdf)]
    return pd.concat(frames, ignore_index=True) if frames else None


SESSION_OUTPUT = (
    "time1 int, time2 int, vid int, xway int, dir int, "
    "pos_min int, pos_max int, seg_min int, seg_max int, n_reports long"
)
SESSION_STATE = "sessions string"


#: A session's extremes and number of reports, in the order in which state holds them.
EXTENTS = ["time1", "time2", "pos_min", "pos_max", "seg_min", "seg_max", "n_reports"]
KEY = ["vid", "xway", "dir"]
PARTIAL_SESSIONS = "vid int, xway int, dir int, marker boolean, " + ", ".join(f"{c} long" for c in EXTENTS)


def local_sessions(gap_s: int, key: tuple[str, ...] = tuple(KEY)):
    """Function for ``mapInPandas`` that joins the reports of each Arrow batch into
    sessions per vehicle, highway and direction, so that far fewer rows are
    exchanged.  Markers pass through."""

    def join(batches):
        for batch in batches:
            markers = batch[batch["marker"]]
            found = batch[~batch["marker"]].sort_values([*key, "time"])
            keys, time = found[list(key)].to_numpy("int64"), found["time"].to_numpy("int64")
            new = (keys[1:] != keys[:-1]).any(axis=1) | (np.diff(time) > gap_s)
            starts = np.flatnonzero(np.concatenate([np.ones(min(len(time), 1), bool), new]))
            columns = dict(zip(key, keys[starts].T)) | {"marker": False}
            for name, column in (("time", time), ("pos", found["pos"]), ("seg", found["seg"])):
                low, high = ("time1", "time2") if name == "time" else (f"{name}_min", f"{name}_max")
                column = np.asarray(column, "int64")
                columns[low] = np.minimum.reduceat(column, starts) if len(starts) else column
                columns[high] = np.maximum.reduceat(column, starts) if len(starts) else column
            columns["n_reports"] = np.diff(np.append(starts, len(time)))
            yield pd.DataFrame(columns)
            if len(markers):
                yield pd.DataFrame({"marker": markers["marker"]}).reindex(columns=[*key, "marker", *EXTENTS])

    return join


#: A session in state: its vehicle, then its extents.
SESSION = [*KEY, *EXTENTS]
TIME2 = SESSION.index("time2")


def _emit(closed: np.ndarray) -> pd.DataFrame:
    found = pd.DataFrame(closed, columns=SESSION)
    return found[[field.split()[0] for field in SESSION_OUTPUT.split(", ")]]


def _open_sessions(state) -> np.ndarray:
    saved = json.loads(state.get[0]) if state.exists else []
    return np.array(saved, "int64").reshape(-1, len(SESSION))


def _keep(state, sessions: np.ndarray, closes_at) -> None:
    if len(sessions):
        state.update((json.dumps(sessions.tolist()),))
        state.setTimeoutTimestamp(int(closes_at(sessions[:, TIME2].min())) - 1)
    elif state.exists:
        state.remove()


def session_step(gap_s: int):
    """State function that closes gap-separated sessions per (vid, xway, dir), called
    per (part, marker).

    State: the open sessions of the part's vehicles.  Arriving local sessions hold no
    late report, so they merge with the open ones.  A session is emitted once no report
    that is not late can reach it any more, that is when ``M > time2 + gap_s``.
    """

    def closes_at(time2):
        return _deadline_ms(time2 + gap_s)

    def step(key, pdfs, state):
        marker = key[-1]
        watermark = state.getCurrentWatermarkMs()
        sessions = _open_sessions(state)
        batch = None if state.hasTimedOut else _frames(pdfs)
        if batch is not None and not marker:
            sessions = np.concatenate([sessions, batch[SESSION].to_numpy("int64")])
            sessions = merge_sessions(sessions, gap_s, len(KEY))
        ended = watermark >= closes_at(sessions[:, TIME2])
        _keep(state, sessions[~ended], closes_at)
        if ended.any():
            yield _emit(sessions[ended])

    return step


def window_session_step(gap_s: int):
    """State function for sessions as a classic event-time session window has them,
    called per (part, marker).

    Uploads are replayed in their order, each with the largest time before it, ``M``.
    A report is late only when its own session window has ended (``time + gap_s <=
    M``) and touches no open session of its vehicle.  A session fires as soon as ``M``
    reaches its end (``M >= time2 + gap_s``); a report after that starts a new one.
    """

    def closes_at(time2):
        return time2 + gap_s

    def replay(batch: pd.DataFrame, sessions: dict[tuple, list], closed: list) -> None:
        batch = batch.sort_values(["arrival", "line_no"], kind="stable")
        marks = batch["zone_mark"].astype("float64").fillna(-np.inf).tolist()
        reports = zip(*(batch[column].tolist() for column in [*KEY, "time", "pos", "seg"]))
        for M, (*vehicle, time, pos, seg) in zip(marks, reports):
            vehicle = tuple(vehicle)
            near, apart = [(time, time, pos, pos, seg, seg, 1)], []
            for session in sessions.get(vehicle, ()):
                if M >= closes_at(session[1]):
                    closed.append((*vehicle, *session))
                elif session[0] - gap_s <= time <= session[1] + gap_s:
                    near.append(session)
                else:
                    apart.append(session)
            if len(near) > 1 or M < closes_at(time):
                columns = zip((min, max, min, max, min, max, sum), zip(*near))
                apart.append(tuple(join(column) for join, column in columns))
            sessions[vehicle] = apart

    def step(key, pdfs, state):
        marker = key[-1]
        sessions, closed = _open_sessions(state), []
        batch = None if state.hasTimedOut else _frames(pdfs)
        if batch is not None and not marker:
            by_vehicle = {}
            for row in sessions.tolist():
                by_vehicle.setdefault(tuple(row[: len(KEY)]), []).append(tuple(row[len(KEY) :]))
            replay(batch, by_vehicle, closed)
            rows = [(*vehicle, *session) for vehicle, found in by_vehicle.items() for session in found]
            sessions = np.array(rows, "int64").reshape(-1, len(SESSION))
        ended = state.getCurrentWatermarkMs() >= _deadline_ms(closes_at(sessions[:, TIME2])) - 1
        _keep(state, sessions[~ended], lambda time2: _deadline_ms(closes_at(time2)) - 1)
        closed = np.concatenate([np.array(closed, "int64").reshape(-1, len(SESSION)), sessions[ended]])
        if len(closed):
            yield _emit(closed)

    return step


def merge_sessions(sessions: np.ndarray, gap_s: int, n_keys: int = 0) -> np.ndarray:
    """Join rows of ``t_min, t_max, p_min, p_max, s_min, s_max, n`` that lie at
    most ``gap_s`` apart; the result is in time order.  With ``n_keys``, that many
    columns stand before these, and only rows that agree in them are joined."""
    if not len(sessions):
        return sessions
    sessions = sessions[np.lexsort(sessions[:, n_keys::-1].T)]
    keys, (first, last) = sessions[:, :n_keys], sessions[:, n_keys : n_keys + 2].T
    # Each key's times are moved beyond those of the key before it.
    moved = np.concatenate([[0], (keys[1:] != keys[:-1]).any(axis=1).cumsum()]) << 34
    reached = np.maximum.accumulate(last + moved)
    starts = np.flatnonzero((first + moved)[1:] - reached[:-1] > gap_s) + 1
    starts = np.concatenate([[0], starts])
    merge = [np.minimum] * n_keys + [np.minimum, np.maximum] * 3 + [np.add]
    columns = [f.reduceat(column, starts) for f, column in zip(merge, sessions.T)]
    return np.stack(columns, axis=1)


ALERT_OUTPUT = "time1 int, time2 int, vid int, xway int, seg int, dir int, pos int"
STOP_STATE = "times string"


SPOT = [*KEY, "seg", "pos"]


def stop_step(n: int, span_s: int):
    """State function raising accident alerts per (vid, xway, dir, seg, pos), called
    per (part, marker).

    State: the last ``n - 1`` stopped times of each of the part's spots.  No arriving
    report is late, so none is earlier than any saved time of its spot; every new
    report closing a window of ``n`` whose span is exactly ``span_s`` raises an
    alert, at once.  A time is released once ``M`` exceeds it by more than
    ``span_s``, when no later report can complete a window with it.
    """

    def step(key, pdfs, state):
        marker = key[-1]
        if state.hasTimedOut:
            state.remove()
            return
        batch = _frames(pdfs)
        if batch is None or marker:
            return
        saved = np.array(json.loads(state.get[0]) if state.exists else [], "int64").reshape(-1, len(SPOT) + 1)
        stops = np.concatenate([saved, batch[[*SPOT, "time"]].to_numpy("int64")])
        order = np.lexsort(stops[:, ::-1].T)
        stops, new = stops[order], order >= len(saved)
        # Whether the report n - 1 places on is of the same spot.
        first, last = stops[: max(len(stops) - n + 1, 0)], stops[n - 1 :]
        full = (first[:, :-1] == last[:, :-1]).all(axis=1)
        hit = full & new[n - 1 :] & (last[:, -1] - first[:, -1] == span_s)
        kept = stops[~np.append(full, np.zeros(len(stops) - len(full), bool))]
        kept = kept[state.getCurrentWatermarkMs() < _deadline_ms(kept[:, -1] + span_s)]
        if len(kept):
            state.update((json.dumps(kept.tolist()),))
            state.setTimeoutTimestamp(int(_deadline_ms(kept[:, -1].max() + span_s)) - 1)
        elif state.exists:
            state.remove()
        if hit.any():
            found = pd.DataFrame(last[hit], columns=[*SPOT, "time2"]).assign(time1=first[hit, -1])
            yield found[[field.split()[0] for field in ALERT_OUTPUT.split(", ")]]

    return step


def _alerts(key: tuple, first, last) -> pd.DataFrame:
    vid, xway, direction, seg, pos = key[:5]
    found = pd.DataFrame({"time1": first, "time2": last}, dtype="int32")
    return found.assign(vid=vid, xway=xway, seg=seg, dir=direction, pos=pos)


def arrival_stop_step(n: int, span_s: int):
    """State function raising accident alerts per (vid, xway, dir, seg, pos) with
    windows in arrival order.

    State: the last ``n - 1`` times that arrived.  Every new report with that
    many before it closes a window, which raises an alert if its largest and
    smallest times are exactly ``span_s`` apart.  No report is late, so the
    state is never released.
    """

    def step(key, pdfs, state):
        batch = _frames(pdfs)
        if batch is None:
            return
        saved = json.loads(state.get[0]) if state.exists else []
        arrived = batch.sort_values(["arrival", "line_no"], kind="stable")["time"]
        times = np.array([*saved, *arrived], "int64")
        state.update((json.dumps(times[max(len(times) - n + 1, 0) :].tolist()),))
        if len(times) >= n:
            windows = np.lib.stride_tricks.sliding_window_view(times, n)
            first, last = windows.min(axis=1), windows.max(axis=1)
            hit = last - first == span_s
            if hit.any():
                yield _alerts(key, first[hit], last[hit])

    return step


CHANGE_KEY = ["stopped", *KEY, "seg", "pos"]
CHANGE_STATE = "known string"
CHANGE_OUTPUT = (
    "arrival long, change long, stopped boolean, vid int, xway int, dir int, seg int, pos int, "
    "time1 int, time2 int, pos_min int, pos_max int, seg_min int, seg_max int"
)


def change_step(gap_s: int, n: int, span_s: int):
    """State function listing what each upload changes, per ``CHANGE_KEY``, called per part.

    Where ``stopped`` is false, the key's rows are local sessions, and changes are
    sessions made (``change`` 1) or replaced (-1).  Where it is true, they are stopped
    reports of one spot, and changes are alerts added or, if a report falls between
    earlier ones, taken away.

    State: all sessions, or all stopped times, of the part's keys, as a report of any
    age may still change them.  Uploads are replayed in their order.
    """

    def sessions(known, upload):
        known = merge_sessions(np.concatenate([np.reshape(known, (-1, 7)), upload]).astype("int64"), gap_s)
        return known, Counter(map(tuple, known[:, :6].tolist()))

    def alerts(known, upload):
        known = np.sort(np.concatenate([known, upload[:, 0]]).astype("int64"))
        firsts = known[: max(len(known) - n + 1, 0)]
        firsts = firsts[known[n - 1 :] - firsts == span_s].tolist()
        return known, Counter((first, first + span_s, None, None, None, None) for first in firsts)

    def step(key, pdfs, state):
        batch = _frames(pdfs)
        if batch is None:
            return
        known = {tuple(at): rows for at, rows in json.loads(state.get[0])} if state.exists else {}
        by = [*CHANGE_KEY, "arrival"]
        rows = batch[[*by, *EXTENTS]].fillna(0).astype("int64").sort_values(by).to_numpy()
        starts = np.flatnonzero((rows[1:, : len(by)] != rows[:-1, : len(by)]).any(axis=1)) + 1
        found, last, before = [], None, None
        for upload in np.split(rows, starts):
            *at, arrival = upload[0, : len(by)].tolist()
            at, upload = tuple(at), upload[:, len(by) :]
            follow = alerts if at[0] else sessions
            if at != last:
                last, before = at, follow(known.get(at, []), upload[:0])[1]
            known[at], after = follow(known.get(at, []), upload)
            for row in after | before:
                if after[row] != before[row]:
                    found.append((arrival, after[row] - before[row], bool(at[0]), *at[1:], *row))
            before = after
        state.update((json.dumps([(at, np.asarray(rows).tolist()) for at, rows in known.items()]),))
        found = pd.DataFrame(found, columns=["arrival", "change", *CHANGE_KEY, *EXTENTS[:6]])
        yield found.astype(dict.fromkeys(EXTENTS[:6], "Int64"))

    return step
