"""What jobs tell the people who run them, shown without any logging set-up."""

from __future__ import annotations

import logging

log = logging.getLogger("sitegap.report")


def report(message: str, *values, warn: bool = False) -> None:
    if not log.hasHandlers():
        log.addHandler(logging.StreamHandler())
    if log.level == logging.NOTSET:
        log.setLevel(logging.INFO)
    log.log(logging.WARNING if warn else logging.INFO, message, *values)
