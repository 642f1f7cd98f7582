from caretally.cli import main

raise SystemExit(main())
