-- uses: counter_rate, label_sets
SELECT job, instance, label_text,
       CASE metric WHEN 'container_network_receive_bytes_total' THEN 'rx'
                   WHEN 'container_network_transmit_bytes_total' THEN 'tx' END AS direction,
       tick, coalesce(labels['interface'], '') AS interface, direction || ' - ' || interface AS legend, value
FROM counter_rate JOIN label_sets USING (label_text)
WHERE direction IS NOT NULL AND labels['id'] = '/' AND interface <> 'lo' AND NOT contains(interface, 'dummy')
