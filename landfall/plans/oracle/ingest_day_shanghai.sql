SELECT topic, "partition", "offset", strftime(timezone('Asia/Shanghai', "timestamp"), '%Y%m%d') AS bucket
FROM ad_log_messages
