from hypothesis import settings

# Disable deadlines: a Spark session runs alongside these tests, so their timings are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, database=None, derandomize=True
)
settings.load_profile("beside_spark")
