"""Hand-made position reports, one vehicle per case, with the expected
results of each rule.  Each string is one report line
``time,vid,spd,xway,lane,dir,seg,pos``."""

SPEED_CASES = {
    "at the limit": (["0,1,90,0,1,0,10,52800"], []),
    "above the limit, column order": (["30,2,91,3,4,1,11,58100"], ["30,2,3,11,1,91"]),
    "duplicates are kept": (
        ["0,3,100,0,1,0,10,52800", "0,3,100,0,1,0,10,52800"],
        ["0,3,0,10,0,100", "0,3,0,10,0,100"],
    ),
}

AVG_SPEED_CASES = {
    "a 120 s gap merges; middle segments and lane do not matter": (
        ["30,11,70,0,1,0,52,274560", "150,11,70,0,2,0,56,296000"],
        ["30,150,11,0,0,399.6666"],
    ),
    "a 121 s gap splits": (["30,12,70,0,1,0,52,274560", "151,12,70,0,1,0,56,296000"], []),
    "float32 division": (
        ["0,13,70,0,1,0,52,279830", "120,13,70,0,1,0,53,285000",
         "240,13,70,0,1,0,54,290300", "360,13,70,0,1,0,56,295684"],
        ["0,360,13,0,0,98.5123"],
    ),
    "westbound": (
        ["0,14,70,2,1,1,56,300000", "100,14,70,2,1,1,54,288000", "200,14,70,2,1,1,52,275000"],
        ["0,200,14,2,1,279.6175"],
    ),
    "never reaches the last segment": (["0,15,70,0,1,0,52,274560", "90,15,70,0,1,0,55,291000"], []),
    "just above the limit shows 60.0": (
        ["0,16,70,0,1,0,52,274560", "76,16,70,0,1,0,54,276000", "152,16,70,0,1,0,56,278637"],
        ["0,152,16,0,0,60.0"],
    ),
    "just below the limit": (
        ["0,17,70,0,1,0,52,274560", "100,17,70,0,1,0,54,277000", "197,17,70,0,1,0,56,279844"],
        [],
    ),
    "zero duration": (
        ["60,18,70,0,1,0,52,274560", "60,18,70,0,1,0,56,296000"],
        ["60,60,18,0,0,9.223372036854776E14"],
    ),
    "zero duration and distance": (["60,19,70,0,1,0,52,274560", "60,19,70,0,1,0,56,274560"], []),
    "a report outside the zone does not bridge a gap": (
        ["0,20,70,0,1,0,52,274560", "100,20,70,0,1,0,57,301000", "200,20,70,0,1,0,56,296000"],
        [],
    ),
    "the highway changes": (["0,21,70,0,1,0,52,274560", "90,21,70,1,1,0,56,296000"], []),
    "two passes": (
        ["0,22,70,0,1,0,52,275000", "100,22,70,0,1,0,56,300000",
         "900,22,70,0,1,0,52,275000", "1000,22,70,0,1,0,56,300000"],
        ["0,100,22,0,0,559.235", "900,1000,22,0,0,559.235"],
    ),
    "extremes, not first and last": (
        ["0,23,70,0,1,0,54,286000", "30,23,70,0,1,0,52,275000",
         "60,23,70,0,1,0,56,300000", "100,23,70,0,1,0,55,291000"],
        ["0,100,23,0,0,559.235"],
    ),
}


def _stop(vid, times, pos=53000, lane=1, spd=0):
    return [f"{t},{vid},{spd},2,{lane},1,10,{pos}" for t in times]


ACCIDENT_CASES = {
    "four reports; column order": (_stop(31, [0, 30, 60, 90]), ["0,90,31,2,10,1,53000"]),
    "overlapping windows": (
        _stop(32, [0, 30, 60, 90, 120, 150]),
        ["0,90,32,2,10,1,53000", "30,120,32,2,10,1,53000", "60,150,32,2,10,1,53000"],
    ),
    "only three reports": (_stop(33, [0, 30, 90]), []),
    "a missed report": (_stop(34, [0, 30, 60, 120]), []),
    "uneven spacing": (_stop(35, [0, 10, 20, 90]), ["0,90,35,2,10,1,53000"]),
    "a duplicate hides an alert": (_stop(36, [0, 30, 30, 60, 90]), []),
    "the position changes": (_stop(37, [0, 30, 60]) + _stop(37, [90], pos=53001), []),
    "a moving report in between": (
        _stop(38, [0, 30]) + _stop(38, [45], spd=20) + _stop(38, [60, 90]),
        ["0,90,38,2,10,1,53000"],
    ),
    "the lane changes": (
        _stop(39, [0, 30]) + _stop(39, [60], lane=3) + _stop(39, [90]),
        ["0,90,39,2,10,1,53000"],
    ),
    "duplicates create an alert": (_stop(40, [0, 0, 0, 90]), ["0,90,40,2,10,1,53000"]),
}


def all_lines():
    lines = []
    for cases in (SPEED_CASES, AVG_SPEED_CASES, ACCIDENT_CASES):
        for rows, _ in cases.values():
            lines.extend(rows)
    return lines


def expected(cases):
    out = []
    for _, rows in cases.values():
        out.extend(rows)
    return sorted(out)
