"""Test doubles for the downstream services. They never open sockets or sleep."""

import json
import time
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

from musterline.plans.job import ServiceConfig
from musterline.sources.senders import CACHE_POLICY, Reply, no_wait


class RequestRecorder:
    """Records requests as files so tests can inspect what Spark worker processes sent."""

    def __init__(self, base_dir):
        self.folder = Path(base_dir) / f"inbox-{uuid4().hex}"
        self.folder.mkdir(parents=True)

    def sender(self, status_fn=lambda request: 200):
        output_dir = self.folder

        def send(request):
            record = {
                "key": request.key,
                "url": request.url,
                "body": request.body.decode(),
            }
            (output_dir / f"{time.monotonic_ns():024}-{uuid4().hex}").write_text(
                json.dumps(record)
            )
            return Reply(status_fn(request), "no thanks")

        return send

    def services(self, cache=lambda request: 200, journey=lambda request: 200):
        policy = replace(CACHE_POLICY, sleep=no_wait)
        return ServiceConfig(
            "cache.example", self.sender(cache), self.sender(journey), policy
        )

    def requests(self):
        """Return the recorded requests in chronological order."""
        return [json.loads(file.read_text()) for file in sorted(self.folder.iterdir())]

    def bodies(self):
        return sorted(request["body"] for request in self.requests())
