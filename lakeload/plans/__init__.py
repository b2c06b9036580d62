"""Jobs and queries per domain: bank exports, industry consumption, meter
readings, persons, checkpoints and lake maintenance."""
