SELECT folder, try_strptime(folder, '%Y_%m_%d_%H_%M_%S') AS run_time
FROM run_folders
WHERE finished AND strftime(run_time, '%Y_%m_%d_%H_%M_%S') = folder
