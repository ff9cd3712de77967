SELECT topic, "partition", "offset",
       strftime(timezone('Asia/Shanghai', "timestamp"), '%Y-%m-%d--%H') AS bucket
FROM ad_log_messages
