-- uses: _jobs
SELECT site, job_id, id, node_request, req_nodes, node_ct, num_cpus, num_gpus, gpu_type FROM jobs
