"""HTTP transports that send reports to the weather networks and alerts to a push topic.

A transport runs on executors. It asks ``secret`` for a network's key when it
sends, for instance from a mounted file, so no key enters a table or a plan;
should an error's text hold the key, it is blanked.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

from stationflow.plans.alerts import PushTransport
from stationflow.plans.delivery import Response, Transport

# Where each network takes reports. Windy takes its key as the last part of the path.
ENDPOINTS = {
    "metoffice": "https://wow.metoffice.gov.uk/automaticreading",
    "openweathermap": "https://api.openweathermap.org/data/3.0/measurements",
    "pwsweather": "https://pwsupdate.pwsweather.com/api/v1/submitwx",
    "wunderground": "https://rtupdate.wunderground.com/weatherstation/updateweatherstation.php",
    "windy": "https://stations.windy.com/pws/update/",
}

# The query parameter that carries the key.
KEY_PARAMETERS = {
    "metoffice": "siteAuthenticationKey",
    "openweathermap": "appid",
    "pwsweather": "PASSWORD",
    "wunderground": "PASSWORD",
}

Opener = Callable[..., object]


def _post(request: urllib.request.Request, secret: str, opener: Opener, timeout_s: float) -> Response:
    """Send one request; an error status is an answer, anything else that fails is an error."""
    try:
        with opener(request, timeout=timeout_s) as reply:
            return Response(reply.status, reply.read().decode("utf-8", "replace"), None)
    except urllib.error.HTTPError as error:
        return Response(error.code, error.read().decode("utf-8", "replace"), None)
    except Exception as error:
        text = f"{type(error).__name__}: {error}"
        for shown in {secret, urllib.parse.quote(secret, safe="")} - {""}:
            text = text.replace(shown, "***")
        return Response(None, None, text)


def network_transport(secret: Callable[[str], str], opener: Opener = urllib.request.urlopen,
                      timeout_s: float = 30.0) -> Transport:
    """Transport to all networks; ``secret`` gives the key of a network by its name."""

    def send(destination: str, query: str | None, body: str | None, station_id: str) -> Response:
        key = secret(destination)
        url, parts = ENDPOINTS[destination], [query] if query else []
        if destination in KEY_PARAMETERS:
            parts.append(urllib.parse.urlencode({KEY_PARAMETERS[destination]: key}))
        else:
            url += urllib.parse.quote(key, safe="")
        headers = {"Content-Type": "application/json"} if body else {}
        data = (body or "").encode("utf-8")
        request = urllib.request.Request(f"{url}?{'&'.join(parts)}", data=data, headers=headers, method="POST")
        return _post(request, key, opener, timeout_s)

    return send


def push_transport(topic_url: str, secret: Callable[[], str], opener: Opener = urllib.request.urlopen,
                   timeout_s: float = 30.0) -> PushTransport:
    """Transport that posts each line to a push topic, with basic authorization."""

    def send(text: str) -> Response:
        key = secret()
        headers = {"Authorization": f"Basic {key}"}
        request = urllib.request.Request(topic_url, data=text.encode("utf-8"), headers=headers, method="POST")
        return _post(request, key, opener, timeout_s)

    return send
