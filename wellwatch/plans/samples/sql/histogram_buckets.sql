-- uses: bucket_rates
SELECT {job: job, instance: instance, label_text: without_le, tick: tick} AS histogram, bound, value
FROM bucket_rates
