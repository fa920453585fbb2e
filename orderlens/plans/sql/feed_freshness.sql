-- Whole minutes since the last payload arrived before the report instant.
SELECT round((epoch_us(TIMESTAMPTZ '2024-08-27 23:00:00+00') - epoch_us(max(received_at))) / 60000000.0)::BIGINT AS minutes
FROM feed_events WHERE received_at <= TIMESTAMPTZ '2024-08-27 23:00:00+00'
