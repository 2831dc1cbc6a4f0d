-- uses: instant_values
SELECT job, instance, tick, sample_ts, value FROM instant_values WHERE metric = 'up' AND label_text = ''
