from playlog.plans.history import known_zones


def test_zone_names_and_offsets_are_known(spark):
    # Made-up profiles; the last three zones do not exist.
    zones = ["Europe/Paris", "+05:30", "-03:00", None, "Mars/Base", "+25:00", "5"]
    profiles = spark.createDataFrame(list(enumerate(zones)), "user_id bigint, time_zone string")
    found = {r.user_id: r.time_zone for r in known_zones(profiles).collect()}
    assert [found[i] for i in range(len(zones))] == ["Europe/Paris", "+05:30", "-03:00", None, None, None, None]
