SELECT time, host, process_guid, process_user, process_image, process_cmd, process_parent_image FROM process_launches
WHERE host = 'fs-hub-01.corp.test' AND time >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND time < TIMESTAMPTZ '2026-02-11 00:00:00+00'
