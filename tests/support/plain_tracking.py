"""Pure-Python reference implementation of tracking, using an HTML parser and a loop over the polls."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from html.parser import HTMLParser
from itertools import groupby, pairwise
from operator import attrgetter
from types import SimpleNamespace
from urllib.parse import urldefrag, urljoin

from tests.support.tables import load_rows

SUCCESS_STATUSES = ("updated", "unchanged")


def extract_page_links(
    page_url: str, html: str | None, mark: str = ".xlsx"
) -> list[SimpleNamespace]:
    links = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag: str, attrs: list) -> None:
            attributes = dict(reversed(attrs))
            href = (attributes.get("href") or "").strip()
            if tag == "a" and "href" in attributes and mark in href:
                style = "".join((attributes.get("style") or "").lower().split())
                hidden_by_style = (
                    "display:none" in style or "visibility:hidden" in style
                )
                resolved_url = _resolve_url(page_url, href)
                links.append(
                    SimpleNamespace(
                        href=href,
                        url=resolved_url,
                        version=resolved_url.split("/")[-1],
                        visible=not (hidden_by_style or "hidden" in attributes),
                    )
                )

    LinkParser().feed(html or "")
    return links


def _resolve_url(base_url: str, href: str) -> str:
    if "://" not in base_url:
        return href
    # Apply ``urljoin`` twice because it does not remove dot segments when the href includes a host.
    joined_url = urljoin(urldefrag(base_url).url, href)
    origin, relative_url = re.fullmatch(r"(\w+://[^/?#]*)(.*)", joined_url).groups()
    return urljoin(origin, relative_url)


class TrackingReference:
    """Computes the expected rows of each tracking job in a method named after the job."""

    def __init__(self, data_dir: str) -> None:
        def load_by_key(table_name: str, key: str) -> dict:
            return {getattr(row, key): row for row in load_rows(data_dir, table_name)}

        self.catalog = load_by_key("source_catalog", "source_id")
        self.snapshots = load_by_key("raw_snapshots", "source_id")
        self.captures = load_by_key("page_captures", "capture_id")
        self.downloads = load_by_key("downloads", "download_id")
        self.files = load_by_key("workbooks", "file_id")
        self.ledger = {
            row.source_id: (row.version or "").strip()
            for row in load_rows(data_dir, "version_ledger")
        }
        for c in self.captures.values():
            links = extract_page_links(c.url, c.html)
            c.link_url = c.version = None
            c.landed = []
            if links and links[0].visible:
                c.link, c.link_url, c.version = "found", links[0].url, links[0].version
            else:
                c.link = (
                    "error" if c.html is None else "link_hidden" if links else "no_link"
                )
        for _, download in sorted(self.downloads.items()):
            capture = self.captures.get(download.capture_id)
            if capture and capture.version == download.file_name:
                capture.landed.append(download)

    def _by_source(self, time_col: str) -> dict[int, list]:
        captures_by_source = defaultdict(list)
        for capture in sorted(
            self.captures.values(), key=attrgetter(time_col, "capture_id")
        ):
            captures_by_source[capture.source_id].append(capture)
        return captures_by_source

    @staticmethod
    def _poll(capture: SimpleNamespace, last_version: str) -> SimpleNamespace:
        status = capture.link
        if status == "found":
            is_new = capture.version != last_version
            status = (
                "unchanged" if not is_new else "updated" if capture.landed else "failed"
            )
        return SimpleNamespace(**vars(capture), status=status, last=last_version)

    def replay(self, time_col: str = "received_at") -> list:
        polls = []
        for source_id, captures in self._by_source(time_col).items():
            last_version = self.ledger.get(source_id, "")
            for capture in captures:
                polls.append(self._poll(capture, last_version))
                last_version = (
                    capture.version if polls[-1].status == "updated" else last_version
                )
        return polls

    def latest_polls(self) -> dict:
        captures_by_source = self._by_source("observed_at")
        fallback = [SimpleNamespace(link="error", version=None)]
        return {
            source_id: self._poll(
                (captures_by_source[source_id] or fallback)[-1],
                self.ledger.get(source_id, ""),
            )
            for source_id in self.catalog
        }

    def _summarize(self, polls: list[tuple[int, str]]) -> tuple:
        updated_sources = [
            self.catalog[source_id]
            for source_id, status in polls
            if status == "updated"
        ]
        names = [
            s.source_name
            for s in sorted(updated_sources, key=attrgetter("ordinal", "source_name"))
        ]
        failed_count = sum(status not in SUCCESS_STATUSES for _, status in polls)
        summary = (
            "İndirilenler: " + ", ".join(names) if names else "Yeni dosya bulunamadı."
        )
        return (
            len(polls),
            failed_count,
            not failed_count,
            min(failed_count, 1),
            str(bool(names)).lower(),
            summary,
        )

    def workbook_links(self):
        for c in self.captures.values():
            for position, link in enumerate(extract_page_links(c.url, c.html)):
                yield c.capture_id, position, c.source_id, link.url, link.version, link.visible

    def resolve_href(self):
        for c in self.captures.values():
            for position, link in enumerate(extract_page_links(c.url, c.html, mark="")):
                yield c.capture_id, position, link.href, link.url

    def first_link(self):
        for c in self.captures.values():
            yield c.capture_id, c.source_id, c.link, c.link_url, c.version

    def link_version(self):
        for source_id, captures in self._by_source("observed_at").items():
            for version in {c.version for c in captures} - {None}:
                timestamps = [c.observed_at for c in captures if c.version == version]
                yield source_id, version, len(timestamps), timestamps[0], timestamps[-1]

    def refresh_sources(self):
        for source_id, p in self.latest_polls().items():
            yield source_id, p.status, p.version, p.last, p.status in SUCCESS_STATUSES, p.status == "updated"

    def detect_changes(self):
        for source_id, p in self.latest_polls().items():
            if p.status in ("updated", "failed"):
                yield source_id, p.capture_id, p.link_url, p.version, p.last, p.last == ""

    def run_status(self):
        polls_by_site = defaultdict(list)
        for source_id, poll in self.latest_polls().items():
            polls_by_site[self.catalog[source_id].site_id].append(
                (source_id, poll.status)
            )
        return [
            (site_id, *self._summarize(polls))
            for site_id, polls in polls_by_site.items()
        ]

    def version_ledger_upsert(self):
        rows = {
            source_id: (version, "kept") for source_id, version in self.ledger.items()
        }
        for source_id, poll in self.latest_polls().items():
            if poll.status == "updated":
                rows[source_id] = poll.version, (
                    "replaced" if source_id in rows else "inserted"
                )
        return [(source_id, *row) for source_id, row in rows.items()]

    def raw_snapshot_publish(self):
        rows = {
            key: (row.version, row.file_id, False)
            for key, row in self.snapshots.items()
        }
        for source_id, poll in self.latest_polls().items():
            if poll.status == "updated":
                rows[source_id] = poll.version, poll.landed[-1].file_id, True
        for source_id, row in rows.items():
            yield source_id, getattr(
                self.catalog.get(source_id), "raw_name", None
            ), *row

    def incremental_refresh(self):
        return [
            (p.capture_id, p.source_id, p.status, p.version, p.last)
            for p in self.replay()
        ]

    def update_summary(self):
        polls_by_run = defaultdict(list)
        for poll in self.replay():
            if poll.source_id in self.catalog:
                polls_by_run[poll.run_id].append((poll.source_id, poll.status))
        return [
            (run_id, *self._summarize(polls)) for run_id, polls in polls_by_run.items()
        ]

    def version_history(self):
        for source_id, polls in groupby(
            self.replay("observed_at"), attrgetter("source_id")
        ):
            updates = [poll for poll in polls if poll.status == "updated"]
            end_times = [poll.observed_at for poll in updates[1:]] + [None]
            for seq, (p, end_time) in enumerate(zip(updates, end_times), 1):
                file_id = p.landed[-1].file_id
                yield source_id, seq, p.capture_id, p.version, p.last, file_id, p.observed_at, end_time

    def source_outages(self):
        for source_id, captures in self._by_source("observed_at").items():
            streaks = [
                list(streak)
                for _, streak in groupby(captures, lambda c: c.link == "found")
            ]
            for streak, next_streak in pairwise([*streaks, None]):
                if streak[0].link != "found":
                    first_failure = (
                        streak[0].capture_id,
                        streak[0].observed_at,
                        streak[0].link,
                    )
                    recovered_at = next_streak and next_streak[0].observed_at
                    yield source_id, *first_failure, streak[-1].observed_at, len(
                        streak
                    ), recovered_at

    def source_freshness(self):
        as_of = max(capture.observed_at for capture in self.captures.values())
        polls_by_source = {
            key: list(group)
            for key, group in groupby(self.replay(), attrgetter("source_id"))
        }
        for source_id in self.catalog:
            polls = polls_by_source.get(source_id, [])
            update_times = [
                poll.observed_at for poll in polls if poll.status == "updated"
            ]
            success_times = [
                poll.observed_at for poll in polls if poll.status in SUCCESS_STATUSES
            ]
            is_stale = not success_times or as_of - max(success_times) > timedelta(
                days=7
            )
            counts = len(polls), len(update_times), len(polls) - len(success_times)
            yield source_id, *counts, max(update_times or [None]), max(
                success_times or [None]
            ), is_stale

    def verify_arrivals(self):
        for download in self.downloads.values():
            capture = self.captures.get(download.capture_id)
            file = self.files.get(download.file_id)
            expected_name = capture and capture.version
            size = file and len(file.content)
            status_checks = {
                "orphan": capture is None,
                "unexpected": expected_name is None,
                "wrong_name": expected_name != download.file_name,
                "file_missing": file is None,
                "empty": size == 0,
                "ok": True,
            }
            yield download.download_id, expected_name, next(
                filter(status_checks.get, status_checks)
            ), size

    def missed_updates(self):
        for source_id, captures in self._by_source("observed_at").items():
            stored_downloads = [
                (c, d) for c in captures for d in c.landed if d.file_id in self.files
            ]
            for (prev_capture, prev_download), (capture, download) in pairwise(
                stored_downloads
            ):
                same_content = (
                    self.files[prev_download.file_id].content
                    == self.files[download.file_id].content
                )
                if prev_capture.version == capture.version and not same_content:
                    url_changed = prev_capture.link_url != capture.link_url
                    yield download.download_id, source_id, download.file_name, download.file_id, prev_download.file_id, url_changed

    def stream_poll_health(self):
        daily_counts = defaultdict(Counter)
        for c in self.captures.values():
            source_name = getattr(self.catalog.get(c.source_id), "source_name", "")
            daily_counts[c.observed_at.date(), source_name][c.link] += 1
        for key, counts in daily_counts.items():
            yield *key, counts.total(), counts["found"], counts["no_link"], counts[
                "link_hidden"
            ], counts["error"]

    def stream_arrival_match(self):
        for c in self.captures.values():
            if c.link == "found":
                on_time_arrivals = [
                    (download.landed_at, download.download_id)
                    for download in c.landed
                    if 0 <= (download.landed_at - c.observed_at).total_seconds() <= 60
                ]
                landed_at, download_id = min(on_time_arrivals, default=(None, None))
                yield c.capture_id, c.version, bool(
                    on_time_arrivals
                ), download_id, landed_at
