from ticketmill.cli import main

raise SystemExit(main())
