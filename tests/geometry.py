"""Pure-Python helpers for haversine distances and random coordinates."""

import math


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def generate_random_points(rng, count, latitude, longitude, lat_delta, lon_delta):
    return [
        (
            round(max(-90, min(90, latitude + rng.uniform(-lat_delta, lat_delta))), 7)
            + 0.0,
            round(
                (longitude + rng.uniform(-lon_delta, lon_delta) + 180) % 360 - 180, 7
            ),
        )
        for _ in range(count)
    ]
