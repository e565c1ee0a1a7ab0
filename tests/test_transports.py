"""HTTP transports through a made-up opener: nothing is sent."""

from __future__ import annotations

import io
import urllib.error
from urllib.parse import parse_qs, urlsplit

import pytest

from stationflow.sinks.transports import network_transport, push_transport

KEY = "made-up key/1"  # not a real credential


class Reply(io.BytesIO):
    status = 200


class Opener:
    def __init__(self, error: Exception | None = None):
        self.requests, self.error = [], error

    def __call__(self, request, timeout):
        self.requests.append(request)
        if self.error:
            raise self.error
        return Reply(b"SUCCESS")


@pytest.mark.parametrize("name, parameter", [
    ("metoffice", "siteAuthenticationKey"), ("pwsweather", "PASSWORD"), ("wunderground", "PASSWORD"),
])
def test_key_joins_the_query(name, parameter):
    opener = Opener()
    answer = network_transport(lambda network: KEY, opener)(name, "dateutc=2024-01-01+00%3A15%3A00&tempf=50", None, "s")
    assert (answer.status, answer.body, answer.error) == (200, "SUCCESS", None)
    (sent,) = opener.requests
    assert sent.get_method() == "POST" and sent.data == b""
    assert parse_qs(urlsplit(sent.full_url).query) == {"dateutc": ["2024-01-01 00:15:00"], "tempf": ["50"], parameter: [KEY]}


def test_windy_takes_the_key_in_the_path_and_openweathermap_a_json_body():
    opener = Opener()
    send = network_transport(lambda network: KEY, opener)
    send("windy", "station=1&temp=2", None, "1")
    send("openweathermap", None, '[{"dt":1}]', "1")
    windy, weather = opener.requests
    assert windy.full_url == "https://stations.windy.com/pws/update/made-up%20key%2F1?station=1&temp=2"
    assert weather.data == b'[{"dt":1}]' and weather.get_header("Content-type") == "application/json"
    assert parse_qs(urlsplit(weather.full_url).query) == {"appid": [KEY]}


def test_refusals_are_answers_and_errors_hide_the_key():
    refused = urllib.error.HTTPError("https://x", 401, "no", {}, io.BytesIO(b"bad key"))
    answer = network_transport(lambda network: KEY, Opener(refused))("windy", "a=1", None, "1")
    assert (answer.status, answer.body) == (401, "bad key")
    broken = ValueError(f"cannot open {KEY} or made-up%20key%2F1")
    answer = network_transport(lambda network: KEY, Opener(broken))("windy", "a=1", None, "1")
    assert answer.status is None and answer.error == "ValueError: cannot open *** or ***"


def test_push_carries_the_text_and_authorization():
    opener = Opener()
    assert push_transport("https://push.example/topic", lambda: KEY, opener)("12:00 [!] 'x': ü").status == 200
    (sent,) = opener.requests
    assert sent.data.decode() == "12:00 [!] 'x': ü" and sent.get_header("Authorization") == f"Basic {KEY}"
